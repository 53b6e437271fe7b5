"""Network descriptions, and the scholarly network as the built-in one.

A description names the vertex types with their tables, and the relations between them
with the rule by which score flows. The table layouts of the scholarly network follow.

A vertex is named by its type and its per-type ``local_id``. Inside the ranking
plans the type travels as a small integer code (``vt``) so that shuffle keys stay
fixed-width; the public outputs carry the type name (``vtype``).
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import types as T

# Vertex type names; the code of a type is its position plus one, which is also the
# block number k of the global id layout (id = local_id + k * block).
VERTEX_TYPES = ("author", "paper", "org", "venue")
TYPE_CODE = {name: i + 1 for i, name in enumerate(VERTEX_TYPES)}

# Block size of the classic global id layout: author ids from 10,000,000, papers
# from 20,000,000, orgs from 30,000,000 and venues from 40,000,000.
ID_BLOCK = 10_000_000


@dataclass(frozen=True)
class VertexTable:
    vtype: str
    table: str  # name of the delivered table
    file: str = ""  # name of the tab-separated file in the classic input layout
    label: str = ""  # the name column shown in reports
    key: str = "local_id"
    stage: int = 0  # see NetworkDescription


@dataclass(frozen=True)
class Relation:
    name: str
    table: str
    file: str
    src_type: str
    dst_type: str
    src_col: str
    dst_col: str
    weight_col: str | None  # None: every edge has weight 1.0
    both_ways: bool  # also sends score from the second end to the first
    rule: str  # "multiply", "divide" or "pass": how a message uses the weight
    lenient: bool = False  # rows without both ends and a finite weight above 0 are left out, not an error
    stage: int = 0  # see NetworkDescription

    @property
    def columns(self) -> tuple[str, ...]:
        cols = ("row_id", self.src_col, self.dst_col)
        return cols + ((self.weight_col,) if self.weight_col else ())


VERTEX_TABLES = (
    VertexTable("author", "authors", "author", "name"),
    VertexTable("paper", "papers", "paper", "title"),
    VertexTable("org", "orgs", "org", "oname"),
    VertexTable("venue", "venues", "venue", "vname"),
)

# The five delivered relations. Score flows from the first end to the second, and
# back as well where both_ways is set; citations flow from citing to cited only.
RELATIONS = (
    Relation("coauthor", "coauthorships", "coauth_vertex", "author", "author",
             "author_a", "author_b", "joint_papers", True, "multiply"),
    Relation("cites", "citations", "citate_vertex", "paper", "paper",
             "citing_paper", "cited_paper", None, False, "pass"),
    Relation("published", "publications", "publish_vertex", "paper", "venue",
             "paper", "venue", None, True, "pass"),
    Relation("works_at", "affiliations", "work_vertex", "author", "org",
             "author", "org", None, True, "pass"),
    Relation("wrote", "authorships", "wrote_vertex", "author", "paper",
             "author", "paper", "position", True, "divide"),
)
RELATION = {r.name: r for r in RELATIONS}


@dataclass(frozen=True)
class NetworkDescription:
    """A typed network to rank: what its vertices are and how score flows between them.

    ``types`` orders the vertex types; a type's code is its position plus one. A type needs no
    vertex table: the ends of relations are vertices too.

    A network that grew can be ranked as it stood at several stages, numbered from 0: a
    table's rows belong to its ``stage`` and all later ones. Each stage has scores of its own.
    """

    types: tuple[str, ...]
    vertices: tuple[VertexTable, ...]
    relations: tuple[Relation, ...]

    def __post_init__(self):
        named = {v.vtype for v in self.vertices} | {t for r in self.relations for t in (r.src_type, r.dst_type)}
        if len(set(self.types)) < len(self.types) or not named <= set(self.types):
            raise ValueError(f"vertex types must be listed once each: {sorted(named)}")
        for r in self.relations:
            if r.rule not in ("multiply", "divide", "pass") or (r.rule == "pass") != (r.weight_col is None):
                raise ValueError(f"{r.name}: rule {r.rule!r} with weight column {r.weight_col!r}")

    @classmethod
    def from_dict(cls, description: dict) -> "NetworkDescription":
        """Reads a description as it may stand in a JSON file.

        ``{"vertices": {type: [table, key]}, "relations": {name: {"table", "from": [type, column], "to":
        [type, column], "weight", "rule", "both_ways", "lenient"}}}``; all after ``to`` may be missing.
        """
        relations = tuple(Relation(
            name, r["table"], "", r["from"][0], r["to"][0], r["from"][1], r["to"][1], r.get("weight"), r.get("both_ways", False),
            r.get("rule", "pass"), r.get("lenient", False)) for name, r in description["relations"].items())
        vertices = tuple(VertexTable(vtype, table, key=key) for vtype, (table, key) in description["vertices"].items())
        ends = [t for r in relations for t in (r.src_type, r.dst_type)]
        return cls(tuple(dict.fromkeys([v.vtype for v in vertices] + ends)), vertices, relations)

    @property
    def score_columns(self) -> tuple[str, ...]:
        """The columns that hold a vertex's scores, one per stage."""
        last = max((t.stage for t in self.vertices + self.relations), default=0)
        return tuple(f"score_{i}" for i in range(last + 1)) if last else ("score",)

    def code(self, vtype: str) -> int:
        return self.types.index(vtype) + 1

    def only(self, *relations: str) -> "NetworkDescription":
        """The part with these relations and the vertex types at their ends; codes stay."""
        kept = tuple(r for r in self.relations if r.name in relations)
        ends = {t for r in kept for t in (r.src_type, r.dst_type)}
        return replace(self, vertices=tuple(v for v in self.vertices if v.vtype in ends), relations=kept)


SCHOLARLY = NetworkDescription(VERTEX_TYPES, VERTEX_TABLES, RELATIONS)
RELATION_BY_TABLE = {r.table: r for r in RELATIONS}

_S, _L, _I, _F, _D = T.StringType(), T.LongType(), T.IntegerType(), T.FloatType(), T.DoubleType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TABLE_SCHEMAS: dict[str, T.StructType] = {
    "authors": _struct(("local_id", _L), ("name", _S), ("author_affi", _S), ("paper_count", _I),
                       ("citation_count", _I), ("h_index", _I), ("p_index", _F), ("up_index", _F),
                       ("keyterms", _S)),
    "papers": _struct(("local_id", _L), ("title", _S), ("authors", _S), ("affiliations", _S),
                      ("year", _I), ("venue", _S), ("abstracts", _S)),
    "orgs": _struct(("local_id", _L), ("oname", _S), ("otype", _S)),
    "venues": _struct(("local_id", _L), ("vname", _S)),
    "coauthorships": _struct(("row_id", _L), ("author_a", _L), ("author_b", _L), ("joint_papers", _D)),
    "citations": _struct(("row_id", _L), ("citing_paper", _L), ("cited_paper", _L)),
    "publications": _struct(("row_id", _L), ("paper", _L), ("venue", _L)),
    "affiliations": _struct(("row_id", _L), ("author", _L), ("org", _L)),
    "authorships": _struct(("row_id", _L), ("author", _L), ("paper", _L), ("position", _D)),
}

VERTEX_TABLE_NAMES = tuple(v.table for v in VERTEX_TABLES)
RELATION_TABLE_NAMES = tuple(r.table for r in RELATIONS)
ALL_TABLE_NAMES = VERTEX_TABLE_NAMES + RELATION_TABLE_NAMES
