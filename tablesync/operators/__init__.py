"""Table operators: change classification, loads, keys, edits and validations."""
