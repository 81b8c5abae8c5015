"""Jobs over employee records and survey responses."""
