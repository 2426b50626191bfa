"""Word-count reports. Unless stated otherwise, they read the ``line`` column and count lowercased words."""
