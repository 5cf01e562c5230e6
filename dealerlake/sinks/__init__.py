"""Writers: versioned tables with atomic publishing."""
