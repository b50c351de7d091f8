"""Jobs that build entire layers of the data lake."""
