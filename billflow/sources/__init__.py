"""Sources and loaders: raw tables, seeds, staged files, extracts and catalog scans."""
