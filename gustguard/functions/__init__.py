"""Column builders: text parsing, time parts and wind arithmetic, all JVM-side."""
