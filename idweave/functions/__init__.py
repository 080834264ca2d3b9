"""Column expressions. All use Spark's built-in functions, except the MinHash signatures."""
