"""DataFrame patterns for handling data skew from hot keys in joins and windows."""
