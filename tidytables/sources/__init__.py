"""Sources and sinks: landed API responses, stored stage tables, CSV files, partitions."""
