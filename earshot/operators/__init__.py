"""DataFrame operators.  Every function returns a lazy DataFrame."""
