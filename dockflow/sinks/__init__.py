"""Writers: snapshot overwrite, CSV export, history append and replacement."""
