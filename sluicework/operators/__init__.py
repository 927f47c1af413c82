"""Generic DataFrame transforms that are independent of any business schema."""
