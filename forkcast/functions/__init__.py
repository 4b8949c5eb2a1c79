"""Native column expressions. They are evaluated in the JVM and do not trigger Spark jobs."""
