"""DataFrame-to-DataFrame operators of the sales cube and the object catalog."""
