"""Column expressions: encoders, array rendering and prediction conversion."""
