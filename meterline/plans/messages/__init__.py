"""Jobs that render chat messages from reports or handler requests, then queue and post them."""
