"""Sources and sinks: table folders, image listings, catalog tables, collections."""
