SELECT table_name, file_id, line_no, column_name FROM cells WHERE missing
