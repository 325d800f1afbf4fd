"""Writers: Parquet (plain, gzip, INT96, time-ranged), CSV (plain and chunked), manifests."""
