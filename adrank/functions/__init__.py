"""Column expressions: pure, JVM-side scalar functions over ad and label columns."""
