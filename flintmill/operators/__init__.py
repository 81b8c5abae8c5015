"""Dataset-agnostic DataFrame transformations, parameterised by column name."""
