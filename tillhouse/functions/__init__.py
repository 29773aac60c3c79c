"""Column expressions shared by all jobs. They are built-ins only and run in the JVM."""
