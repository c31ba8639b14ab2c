"""DataFrame-to-DataFrame operators over entity frames."""
