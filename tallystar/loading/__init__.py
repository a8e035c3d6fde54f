"""Jobs that create, load and maintain the star schema."""
