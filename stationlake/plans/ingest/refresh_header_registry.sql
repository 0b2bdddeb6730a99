{{updated_registry}}
