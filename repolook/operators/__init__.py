"""DataFrame-to-DataFrame operators of the lookup service, its broker and its monitor."""
