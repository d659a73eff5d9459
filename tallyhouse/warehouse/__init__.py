"""The warehouse layer: slowly changing dimensions and the versioned sales fact."""
