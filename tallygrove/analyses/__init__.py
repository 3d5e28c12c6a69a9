"""DataFrame queries for the complaint, restaurant and sampling studies."""
