"""End-to-end runs from raw input to saved results: quarantine, selection, reporting and restart."""
