"""MLlib pipeline stages for the tokenizer, encoder and classification head, with tuning and persistence support."""
