"""Jobs: named reports over a raw folder, the daily run and incremental refreshes."""
