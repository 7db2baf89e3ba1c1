"""Writers for the silver layer and the warehouse."""
