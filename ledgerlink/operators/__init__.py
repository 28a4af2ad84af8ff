"""DataFrame-to-DataFrame operators of the posting flow."""
