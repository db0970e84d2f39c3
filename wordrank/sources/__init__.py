"""Reading corpora and count tables from text files and tables, and writing count tables."""
