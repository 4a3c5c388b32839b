"""Dataset definitions: table schemas, categorical values and row validation rules."""
