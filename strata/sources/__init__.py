"""Reading and writing the lake: bronze slices, file listings, schemas and keyed tables."""
