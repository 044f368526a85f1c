"""Writers: partitioned tables, the device-day rollup, CSV report exports."""
