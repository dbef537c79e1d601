"""Writers for company tables, XML import files and the target books."""
