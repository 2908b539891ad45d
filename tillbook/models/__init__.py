"""Data models from staging to marts, defined as DataFrame transformations. `Books` defines their dependencies."""
