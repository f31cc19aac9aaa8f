"""Column expressions: the tokenizer, exact time buckets and record rendering."""
