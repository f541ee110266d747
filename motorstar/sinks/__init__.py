"""Writers: storage layers, CSV exports and relational tables."""
