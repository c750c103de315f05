"""Data repair models, trained on the input data and evaluated on held-out rows."""
