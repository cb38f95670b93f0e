"""Jobs that incrementally update stored tables with new and late-arriving sales."""
