"""Column expressions: vendor rules, card masking, UTF-8 sizes and line splitting."""
