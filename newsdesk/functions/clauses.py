"""The clauses and noun phrases of parsed sentences, found for whole batches of trees at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from newsdesk.functions.parse_trees import TREE_PARTS, Trees, lists, structs

# Auxiliary verbs: forms of BE (passive), modals and DO support.
AUXILIARY_BE = ["AM", "IS", "ARE", "WAS", "WERE", "BE", "BEEN", "BEING"]
AUXILIARY_OTHER = ["WILL", "WOULD", "SHALL", "SHOULD", "CAN", "COULD", "MAY", "MIGHT", "MUST",
                   "DO", "DOES", "DID", "HAS", "HAVE", "HAD"]
NEGATORS = ["NOT", "N'T", "NEVER"]
REFLEXIVE_PRONOUNS = ["ITSELF", "THEMSELVES", "HIMSELF", "HERSELF"]
PERSONAL_PRONOUNS = ["IT", "THEY", "THEM", "HE", "HIM", "SHE", "HER"]
CLAUSE_LABELS = ["S", "SQ", "SINV"]

NOUN_PHRASES_TYPE = ("array<struct<np_id:int,first_token:int,last_token:int,parts:array<int>,further:array<int>,"
                     "compound:boolean,pronoun:string>>")
CLAUSES_TYPE = ("array<struct<clause_id:int,verb:string,verb_tag:string,verb_pos:int,particle:string,passive:boolean,"
                "negated:boolean,subject_np:int,object_np:int,object_head:string,pps:array<struct<prep:string,np_id:int>>,"
                "phrases:array<struct<side:string,prep:string,np_id:int,head:string,words:array<string>>>,"
                "parent_clause:int,first_token:int,last_token:int,own_subject:int,outer_subject:int>>")


def _ints(values: np.ndarray) -> pa.Array:
    return pa.array(values, pa.int32())


def _joined(n: int, *pieces: tuple[np.ndarray, ...]) -> tuple[np.ndarray, ...]:
    """Pieces of (row, values...) put together by row, in the order given; first the number of values of each row."""
    rows, *values = (np.concatenate(column) for column in zip(*pieces, strict=True))
    order = np.argsort(rows, kind="stable")
    return np.bincount(rows, minlength=n), *(v[order] for v in values)


def noun_phrase_lists(trees: Trees) -> pa.Array:
    """Per sentence its noun phrases, deepest first.

    ``parts`` are the noun phrases directly inside one, ``further`` those of
    its prepositional and verb phrases; both are 1-based places in this list.
    ``compound`` tells of a conjunction, and ``pronoun`` is set on a phrase
    made of one pronoun.
    """
    noun_phrase, leaf = trees.labelled("NP".__eq__), trees.word >= 0
    nodes = np.flatnonzero(noun_phrase)
    nodes = nodes[np.lexsort((nodes, -trees.depth[nodes], trees.start[nodes]))]
    counts = trees.per_sentence(nodes)
    place = np.zeros(len(trees.parent), np.int64)
    place[nodes] = np.arange(len(nodes)) - np.repeat(np.cumsum(counts) - counts, counts) + 1
    inner = trees.first_child(noun_phrase)

    def within(label: str) -> tuple[np.ndarray, np.ndarray]:
        rows, phrases = trees.children(nodes, trees.labelled(label.__eq__))
        return rows[inner[phrases] >= 0], inner[phrases][inner[phrases] >= 0]

    n_parts, parts = _joined(len(nodes), trees.children(nodes, noun_phrase))
    n_further, further = _joined(len(nodes), within("PP"), within("VP"))
    only = trees.first_child(leaf)[nodes]
    alone = (only == trees.last_child(leaf)[nodes]) & trees.worded(REFLEXIVE_PRONOUNS + PERSONAL_PRONOUNS)[only]
    return lists(counts, structs(
        np_id=trees.ids(nodes), first_token=_ints(trees.first_token[nodes]), last_token=_ints(trees.last_token[nodes]),
        parts=lists(n_parts, _ints(place[parts])), further=lists(n_further, _ints(place[further])),
        compound=pa.array(trees.first_child(trees.labelled("CC".__eq__))[nodes] >= 0),
        pronoun=trees.texts(np.where(alone, only, -1))))


def clause_lists(trees: Trees) -> pa.Array:
    """Per sentence one clause for each verb phrase that carries its own verb (auxiliary chains are folded in).

    ``phrases`` are the noun phrases beside the verb: the subject and those
    of its prepositional phrases, then those after the verb. ``own_subject``
    is the clause's subject, or that of the nearest clause around it that has
    one; ``outer_subject`` starts from the clause around it.
    """
    parent, first_child = trees.parent, trees.first_child
    noun_phrase, verb_phrase, prep_phrase, subordinate = (
        trees.labelled(label.__eq__) for label in ("NP", "VP", "PP", "SBAR"))
    leaf, noun = trees.word >= 0, trees.labelled(lambda label: label.startswith("NN"))
    preposition = trees.labelled(lambda label: label in ("IN", "TO"))
    verb_of = first_child(leaf & trees.labelled(lambda label: label.startswith("VB")))
    first_np, head_of = first_child(noun_phrase), trees.last_child(leaf & noun)
    auxiliary = trees.worded(AUXILIARY_BE + AUXILIARY_OTHER)[verb_of] & (first_child(verb_phrase) >= 0)
    clause = np.flatnonzero(verb_phrase & (verb_of >= 0) & ~auxiliary)
    verb, around = verb_of[clause], parent[clause]

    # Up the chain of auxiliaries.
    negator = first_child(trees.worded(NEGATORS)) >= 0
    top, negated = clause.copy(), negator[clause]
    while len(rising := np.flatnonzero(verb_phrase[parent[top]])):
        top[rising] = parent[top[rising]]
        negated[rising] |= negator[top[rising]]
    sentence, above = parent[top], parent[parent[top]]
    outer = parent[above]

    def before(node: np.ndarray) -> np.ndarray:
        return np.where(trees.last_token[first_np[node]] < trees.first_token[top], first_np[node], -1)

    # "Norland, which attacked ...": the subject is the noun phrase that the relative clause belongs to.
    subject = np.where(trees.labelled(lambda label: label in CLAUSE_LABELS)[sentence], before(sentence), -1)
    relative = subordinate[above] & noun_phrase[outer] & (first_child(trees.labelled("WHNP".__eq__))[above] >= 0)
    subject = np.where((subject < 0) & relative, before(outer), subject)
    enclosing = np.where(verb_phrase[above], above, np.where(subordinate[above] & verb_phrase[outer], outer, -1))
    participle = trees.labelled("VBN".__eq__)[verb]
    passive = participle & verb_phrase[around] & trees.worded(AUXILIARY_BE)[verb_of[around]]
    unknown = participle & ((around < 0) | (verb_phrase[around] & (verb_of[around] < 0)))

    subject_of, clause_around = np.full((2, len(parent)), -1)
    subject_of[clause], clause_around[clause] = subject, enclosing

    def nearest_subject(node: np.ndarray) -> np.ndarray:
        node = node.copy()
        while len(rest := np.flatnonzero((node >= 0) & (subject_of[node] < 0))):
            node[rest] = clause_around[node[rest]]
        return subject_of[node]

    # The phrases before and after the verb, each with its preposition.
    has_subject = np.flatnonzero(subject >= 0)
    of_subject, subject_pps = trees.children(subject[has_subject], prep_phrase)
    np_rows, nps = trees.children(clause, noun_phrase)
    pp_rows, pps = trees.children(clause, prep_phrase)
    of_np, np_pps = trees.children(nps, prep_phrase)

    def piece(rows: np.ndarray, phrases: np.ndarray, after: bool, prep: bool) -> tuple[np.ndarray, ...]:
        return (rows, first_np[phrases] if prep else phrases,
                first_child(preposition)[phrases] if prep else np.full(len(rows), -1), np.full(len(rows), after))

    n_phrases, phrase, prep, after = _joined(
        len(clause), piece(has_subject, subject[has_subject], False, False), piece(has_subject[of_subject], subject_pps, False, True),
        piece(np_rows, nps, True, False), piece(pp_rows, pps, True, True), piece(np_rows[of_np], np_pps, True, True))
    nested = (first_child(leaf)[phrase] < 0) & (first_np[phrase] >= 0)
    core = np.where(nested, first_np[phrase], phrase)
    word_rows, words = trees.children(core, leaf)
    phrases = structs(side=pa.array(["before", "after"]).take(pa.array(after.astype(np.int64))), prep=trees.texts(prep),
                      np_id=trees.ids(phrase), head=trees.texts(head_of[core]),
                      words=lists(np.bincount(word_rows, minlength=len(core)), trees.texts(words)))
    particle = first_child(leaf)[first_child(trees.labelled("PRT".__eq__))[clause]]
    return lists(trees.per_sentence(clause), structs(
        clause_id=trees.ids(clause), verb=trees.texts(verb), verb_tag=trees.tags(verb), verb_pos=_ints(trees.first_token[verb]),
        particle=trees.texts(particle), passive=pa.array(passive, mask=unknown), negated=pa.array(negated),
        subject_np=trees.ids(subject), object_np=trees.ids(first_np[clause]), object_head=trees.texts(head_of[first_np[clause]]),
        pps=lists(np.bincount(pp_rows, minlength=len(clause)), structs(
            prep=trees.texts(first_child(preposition & leaf)[pps]), np_id=trees.ids(first_np[pps]))),
        phrases=lists(n_phrases, phrases), parent_clause=trees.ids(enclosing), first_token=_ints(trees.first_token[clause]),
        last_token=_ints(trees.last_token[clause]), own_subject=trees.ids(nearest_subject(clause)),
        outer_subject=trees.ids(nearest_subject(enclosing))))


#: What event coding reads from a parse.
CODING_PARTS = {"tokens": TREE_PARTS["tokens"], "token_np": TREE_PARTS["token_np"],
                "noun_phrases": (NOUN_PHRASES_TYPE, noun_phrase_lists), "clauses": (CLAUSES_TYPE, clause_lists)}
