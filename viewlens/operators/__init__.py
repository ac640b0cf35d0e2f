"""DataFrame-to-DataFrame operators over the viewing log."""
