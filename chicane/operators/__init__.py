"""Domain-independent relational operators that tolerate key skew."""
