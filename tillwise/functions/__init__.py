"""Row-level expressions that run inside the JVM."""
