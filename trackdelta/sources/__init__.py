"""I/O for input directories, stores, exports and shared scratch space."""
