"""Jobs on card transactions and their customers."""
