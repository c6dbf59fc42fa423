"""Writers of exported tables and of the control table."""
