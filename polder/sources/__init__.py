"""Sources and sinks: survey tables, file listings, region uploads, file codecs."""
