"""End-to-end batch jobs over a folder of landing tables, and the zone writers they use."""
