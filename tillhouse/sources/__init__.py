"""Read inputs and publish tables on shared storage."""
