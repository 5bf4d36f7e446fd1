"""Declarative description of a warehouse: its feeds, and the store tables made from them.

A :class:`Catalog` is all that the load knows of an entity. Another feed needs an
:class:`Entity` with the columns of its files and the tables that they fill, and no
other code. ``MUSIC`` describes the music catalog; its column lists and table layouts
must match the snapshot files the extractor writes and the tables downstream tools read.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from graphlib import CycleError, TopologicalSorter

from pyspark.sql import types as T


@dataclass(frozen=True)
class Made:
    """How a store column is made: from which feed column, and as what.

    ``key`` is a surrogate key; with a ``parent`` it is replaced by the unknown member's
    where that table lacks it. The others are ``text`` as it is, ``int`` and ``date``.
    """

    source: str
    kind: str = "text"
    parent: str | None = None


@dataclass(frozen=True)
class StoreTable:
    """One store table: its columns in order, its key, and what its change hash covers.

    The hash covers the store columns ``hashed_keys``, then the feed columns ``hashed``.
    Feed rows with a NULL in one of ``needs`` make no row. Tables are upserted without
    history, or only ever gain rows if ``append_only``.
    """

    columns: dict[str, Made]
    keys: tuple[str, ...]
    hashed: tuple[str, ...] = ()
    hashed_keys: tuple[str, ...] = ()
    trim_hashed: bool = True
    needs: tuple[str, ...] = ()
    append_only: bool = False

    @property
    def schema(self) -> T.StructType:
        """Stage and store tables share these columns."""
        types = {"int": T.IntegerType(), "date": T.DateType()}
        fields = [T.StructField(name, types.get(made.kind, T.StringType())) for name, made in self.columns.items()]
        return T.StructType([*fields, T.StructField("hdif", T.StringType()), T.StructField("data_load_id", T.IntegerType())])

    @property
    def parents(self) -> dict[str, Made]:
        """The columns that refer to a row of another table."""
        return {name: made for name, made in self.columns.items() if made.parent}


@dataclass(frozen=True)
class Entity:
    """One kind of snapshot file: its columns, in the order the extractor writes them, and its store tables."""

    columns: tuple[str, ...]
    tables: dict[str, StoreTable] = field(default_factory=dict)


class Catalog:
    """Entities in load order: each after those that its tables refer to."""

    def __init__(self, entities: dict[str, Entity]):
        self.tables = {name: table for e in entities.values() for name, table in e.tables.items()}
        self.owners = {table: name for name, e in entities.items() for table in e.tables}
        if len(self.tables) < sum(len(e.tables) for e in entities.values()):
            raise ValueError("two entities fill a table of the same name")
        for name, table in self.tables.items():
            for made in table.parents.values():
                if made.parent not in self.tables:
                    raise ValueError(f"{name} refers to {made.parent}, which no entity fills")
                if len(self.tables[made.parent].keys) != 1:
                    raise ValueError(f"{name} refers to {made.parent}, whose key has several columns")
        needed = {name: {self.owners[made.parent] for table in e.tables.values() for made in table.parents.values()}
                  for name, e in entities.items()}
        try:
            order = list(TopologicalSorter(needed).static_order())
        except CycleError as e:
            raise ValueError(f"parents form a cycle: {' -> '.join(e.args[1])}") from e
        self.entities = {name: entities[name] for name in order}
        #: Tables that others refer to, each with an unknown member.
        self.parents = [name for name in self.tables if any(made.parent == name for t in self.tables.values() for made in t.parents.values())]

    def extended(self, name: str, entity: Entity) -> Catalog:
        """This catalog and one more entity."""
        return Catalog({**self.entities, name: entity})


MUSIC = Catalog({
    "artists": Entity(("genre", "name", "id", "popularity", "followers"), {
        "artists": StoreTable(
            {"artist_id": Made("id", "key"), "artist_src_id": Made("id"), "artist_nm": Made("name"),
             "artist_popularity": Made("popularity", "int"), "artist_followers": Made("followers", "int")},
            keys=("artist_id",), hashed=("name", "popularity", "followers")),
        "genres": StoreTable(
            {"genre_id": Made("genre", "key"), "genre_nm": Made("genre")},
            keys=("genre_id",), hashed=("genre",), needs=("genre",), append_only=True),
        "artist_genres": StoreTable(
            {"genre_id": Made("genre", "key"), "artist_id": Made("id", "key")},
            keys=("genre_id", "artist_id"), hashed=("genre", "id"), trim_hashed=False, needs=("genre", "id"), append_only=True),
    }),
    # The hash covers the source artist id, so an album first stored with the unknown
    # artist keeps it until a hashed field changes.
    "albums": Entity(("name", "album_id", "release_date", "total_tracks", "artist_id"), {
        "albums": StoreTable(
            {"album_id": Made("album_id", "key"), "artist_id": Made("artist_id", "key", "artists"), "album_src_id": Made("album_id"),
             "album_nm": Made("name"), "release_dt": Made("release_date", "date"), "total_tracks": Made("total_tracks", "int")},
            keys=("album_id",), hashed=("artist_id", "name", "release_date", "total_tracks")),
    }),
    # The hash covers the resolved keys, so a track stored with an unknown parent is
    # repaired when a later load sees the parent.
    "tracks": Entity(("track_id", "track_name", "popularity", "duration_ms", "album_id", "artist_id"), {
        "tracks": StoreTable(
            {"track_id": Made("track_id", "key"), "album_id": Made("album_id", "key", "albums"),
             "artist_id": Made("artist_id", "key", "artists"), "track_src_id": Made("track_id"), "track_nm": Made("track_name"),
             "track_popularity": Made("popularity", "int"), "duration_ms": Made("duration_ms", "int")},
            keys=("track_id",), hashed=("track_name", "popularity", "duration_ms"), hashed_keys=("artist_id", "album_id")),
    }),
})

#: All credited artists of each track, for a catalog that loads them too.
CREDITS = Entity(("track_id", "artist_id"), {
    "credits": StoreTable(
        {"track_id": Made("track_id", "key", "tracks"), "artist_id": Made("artist_id", "key", "artists"),
         "track_src_id": Made("track_id"), "artist_src_id": Made("artist_id")},
        keys=("track_src_id", "artist_src_id"), hashed_keys=("track_id", "artist_id")),
})

# The music catalog's parts by name.
FEED_COLUMNS = {name: [*entity.columns] for name, entity in MUSIC.entities.items()}
STORE_SCHEMAS = {name: table.schema for name, table in MUSIC.tables.items()}
STORE_KEYS = {name: [*table.keys] for name, table in MUSIC.tables.items()}

# Feed columns declared as integers in the stage and store layers.
INT_COLUMNS = {name: [made.source for table in entity.tables.values() for made in table.columns.values() if made.kind == "int"]
               for name, entity in MUSIC.entities.items()}

# Longest text the landing layer declares for a raw value.
MAX_TEXT_LENGTH = 360

# Foreign keys of the store: (edge name, child table, child column, parent table).
FOREIGN_KEYS = [
    ("albums_artist", "albums", "artist_id", "artists"),
    ("tracks_album", "tracks", "album_id", "albums"),
    ("tracks_artist", "tracks", "artist_id", "artists"),
    ("bridge_artist", "artist_genres", "artist_id", "artists"),
    ("bridge_genre", "artist_genres", "genre_id", "genres"),
]

LEDGER_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType(), True),
    T.StructField("data_load_id", T.IntegerType(), True),
    T.StructField("status", T.StringType(), True),
    T.StructField("arrived_ts", T.TimestampType(), True),
    T.StructField("registered_ts", T.TimestampType(), True),
    T.StructField("finished_ts", T.TimestampType(), True),
])

# Ledger states.
IN_PROGRESS, FINISHED, FAILED = "in progress", "finished", "failed"
