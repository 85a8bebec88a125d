"""Writers: delimited text, key-value containers, partitioned folders, and
outputs that are replaced as a whole."""
