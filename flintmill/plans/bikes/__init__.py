"""Graph jobs over bike-share data, with stations as vertices and trips as edges."""
