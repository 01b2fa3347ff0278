"""Jobs that compose operators into checked, loaded runs."""
