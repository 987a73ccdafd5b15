"""Column expressions. All use Spark built-ins, so execution stays in the JVM."""
