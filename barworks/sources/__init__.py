"""Sources and sinks: landed tables, text folders, the quote topic, text writers."""
