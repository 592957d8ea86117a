"""Writers: CSV export, never-overwritten archive, SQL table append, and `publish`
to all of them."""
