"""Entity resolution: find and merge breweries that the directory lists under multiple ids."""
