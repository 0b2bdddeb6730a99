"""Writers for named files, snapshots, registries and versioned tables."""
