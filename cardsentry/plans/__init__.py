"""Jobs: each function takes (spark, data_dir), reads the tables it needs
from ``data_dir`` and returns its result as a DataFrame.  Jobs that publish
tables write them under ``cardsentry.session.output_root``."""
