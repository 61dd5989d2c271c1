"""Writers: exports, the stored report model and atomically published tables."""
