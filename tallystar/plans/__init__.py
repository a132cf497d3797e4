"""Jobs that restore, scale up, model, reorganise and tear down the warehouse."""
