"""Sources and sinks: landed feed pages, snapshot tables, staging area and warehouse."""
