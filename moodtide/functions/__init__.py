"""Column expressions: text cleaning, time arithmetic, sentiment metrics and strict decoding."""
